"""Jobs that read, apply and write whole dimensions, and the named warehouse queries."""
