"""Revenue, inventory, customer and cast analytics beyond the standard reports."""
