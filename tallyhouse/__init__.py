"""tallyhouse: a retail analytics warehouse built from Spark DataFrame jobs.

Daily CSV drops of stores, products, customers and sales are landed as text, profiled,
quarantined row by row with a reason, staged, modelled into a star schema with slowly changing
dimensions, and served as reporting marts with reconciliation checks and a batch audit trail.
"""

__version__ = "0.1.0"
