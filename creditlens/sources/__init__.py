"""Source tables: declared schemas, typed loaders and exact CSV round trips."""
