"""Table definitions for the shop and star schemas: columns, types, defaults, limits and keys."""
