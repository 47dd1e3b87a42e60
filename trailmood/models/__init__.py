"""Models for classification, clustering, forecasting and recommendation."""
