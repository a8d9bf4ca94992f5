"""Models trained on the shop's historical data to replace the source systems' static estimates."""
