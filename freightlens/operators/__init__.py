"""DataFrame -> DataFrame operators of the freight-yield workload."""
