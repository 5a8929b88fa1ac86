"""Jobs that build the date-by-region panel and use it to analyse weather, outages and prices."""
