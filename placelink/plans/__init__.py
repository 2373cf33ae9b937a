"""Jobs that compose the operators to build records, links and the crosswalk from raw tables."""
