"""Quality and sustainability reports built on the star schema.

Facts are aggregated first, so window functions run over days, months or products rather than individual fact rows.
"""
