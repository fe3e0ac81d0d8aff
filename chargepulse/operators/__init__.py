"""DataFrame -> DataFrame steps of the recharge jobs."""
