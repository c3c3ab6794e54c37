"""Multi-step pipelines: building and publishing the models, and the full refresh from raw input to reports."""
