"""Jobs that analyse prices and demand at market-interval granularity."""
