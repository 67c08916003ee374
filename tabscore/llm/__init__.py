"""Text preprocessing for language model training.

Each operator has its own module and works on any DataFrame. ``jobs`` applies the operators to the corpus
tables, and ``stages`` defines the steps that convert raw documents into packed training sequences.
"""
