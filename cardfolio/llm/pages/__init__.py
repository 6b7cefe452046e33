"""Extract the main content of web pages by classifying DOM nodes with gradient-boosted trees."""
