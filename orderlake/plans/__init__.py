"""End-to-end pipelines that span multiple lakehouse layers."""
