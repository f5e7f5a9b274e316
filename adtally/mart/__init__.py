"""Build, load and repair the hourly mart of impressions, clicks and revenue."""
