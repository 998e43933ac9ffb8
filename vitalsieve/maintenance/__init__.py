"""Document store maintenance and publishing of historical readings."""
