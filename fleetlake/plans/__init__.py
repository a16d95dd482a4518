"""Multi-step jobs that read and write the lake and are safe to rerun after an interruption."""
