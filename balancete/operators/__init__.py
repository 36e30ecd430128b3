"""DataFrame -> DataFrame operators over ledger, registry and log tables."""
