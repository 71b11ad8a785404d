"""End-to-end jobs: model assembly, warehouse refresh, loads and the runnable queries."""
