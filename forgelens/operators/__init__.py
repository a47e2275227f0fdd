"""General-purpose DataFrame operators. All are independent of the commit and issue schemas and tolerate hot keys."""
