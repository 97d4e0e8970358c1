"""Models for customer segmentation, negative reviews and delivery times."""
