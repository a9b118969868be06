"""The readmission classifier and the payment anomaly detector."""
