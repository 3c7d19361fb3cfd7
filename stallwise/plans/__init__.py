"""Multi-stage pipelines: the warehouse build and the daily refresh."""
