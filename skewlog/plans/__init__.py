"""End-to-end jobs: settings, log generation and log profiling."""
