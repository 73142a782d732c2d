"""Models trained on bars: forecasting, trading day clustering and anomaly scoring."""
