"""End-to-end jobs that orchestrate the layers and reports and are safe to rerun if interrupted."""
