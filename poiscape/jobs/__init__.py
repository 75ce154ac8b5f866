"""End-to-end jobs run by the CLI. They read input paths and produce reports and output files."""
