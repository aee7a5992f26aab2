"""End-to-end jobs that read, transform and write data: collect, compact, train, sweep and refresh."""
