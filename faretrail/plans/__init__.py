"""End-to-end jobs that read and write a store. Each job is safe to rerun after an interruption at any point."""
