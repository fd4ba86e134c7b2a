"""DataFrame operators of the warehouse: cleaning, pricing, key checks, approximations."""
