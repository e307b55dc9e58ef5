"""Price models: forecasting, estimation, segmentation and station effects."""
