"""DataFrame transformations, from ledger cleaning to reporting."""
