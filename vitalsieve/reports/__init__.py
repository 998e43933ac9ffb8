"""Reports on feed data quality, the impact of cleaning, and wearer activity."""
