"""Jobs defined by YAML files, and the daily refresh of the whole warehouse."""
