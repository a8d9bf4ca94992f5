"""Customer, product, inventory, marketing, delivery and payment analytics."""
