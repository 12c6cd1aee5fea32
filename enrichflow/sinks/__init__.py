"""Writers: catalog appends, staged loads, partitioned overwrites and merged state tables."""
