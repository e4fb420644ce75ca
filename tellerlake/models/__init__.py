"""Statistical models for fraud scoring, anomaly detection, card segmentation and cash demand."""
