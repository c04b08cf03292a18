"""Logical plans for the models: DataFrame transformations that perform no writes."""
