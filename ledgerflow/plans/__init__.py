"""Load pipelines and runnable jobs: land, type, load, reload and archive the feed."""
