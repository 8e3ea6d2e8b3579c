"""Update tables incrementally as files arrive instead of in a daily batch run.

No stream uses a watermark, because corrections can arrive arbitrarily late and late data must not
be dropped. The latest records are stored in warehouse tables, and every micro-batch is applied
idempotently.
"""
