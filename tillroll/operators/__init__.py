"""DataFrame-to-DataFrame operators: staging, models, marts, checks, faults, reports, run analytics."""
