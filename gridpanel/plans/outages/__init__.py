"""Jobs that process the history of network outage bookings."""
