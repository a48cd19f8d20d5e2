"""The two end-to-end forecasting pipelines, from landed bars to stored results."""
