"""DataFrame -> DataFrame building blocks used by the jobs in ``logweave.plans`` and
``logweave.streaming``."""
