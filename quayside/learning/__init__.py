"""Models trained on shipment data: code and price imputation, forecasting, segmentation and anomaly detection."""
