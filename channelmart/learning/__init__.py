"""Models trained on the warehouse's posts, images and manually annotated labels."""
