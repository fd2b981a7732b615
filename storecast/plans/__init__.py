"""End-to-end jobs that combine operators and models and write their output to a workspace."""
