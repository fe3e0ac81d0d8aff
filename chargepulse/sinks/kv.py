"""Key-value store clients for :func:`chargepulse.sinks.tables.write_key_values_with`.

Totals are written as absolute values: a hash field per measure for request
keys, a plain value for hour counters.  Setting (not incrementing) keeps a
replayed batch harmless.
"""

from __future__ import annotations

try:
    import redis
except ImportError:
    redis = None


class RedisTotalsClient:
    """Writes ``store_key, field, value`` rows to Redis: HSET with a field, SET without."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, batch: int = 500):
        if redis is None:
            raise RuntimeError("the redis package is not installed")
        self.conn = redis.Redis(host=host, port=port, db=db)
        self.pipe = self.conn.pipeline(transaction=False)
        self.batch = batch
        self.pending = 0

    def set(self, store_key: str, field: str | None, value: str) -> None:
        if field is None:
            self.pipe.set(store_key, value)
        else:
            self.pipe.hset(store_key, field, value)
        self.pending += 1
        if self.pending >= self.batch:
            self.pipe.execute()
            self.pending = 0

    def close(self) -> None:
        if self.pending:
            self.pipe.execute()
        self.conn.close()


def redis_totals_factory(host: str, port: int = 6379, db: int = 0):
    """A per-task client factory for :func:`write_key_values_with`."""

    def make() -> RedisTotalsClient:
        return RedisTotalsClient(host, port, db)

    return make
