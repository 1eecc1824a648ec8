"""Layer builds, storage and catalog: the jobs that write the lake."""
