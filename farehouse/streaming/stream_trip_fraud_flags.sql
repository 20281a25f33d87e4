SELECT * FROM fraud_detection_insights
