"""Jobs that process JSON responses from the product catalog and the image registry."""
