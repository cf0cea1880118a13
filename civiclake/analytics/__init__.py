"""Reports on indicators, satisfaction, training and entities.

Unless noted otherwise, reports count rows as the silver layer does: resent rows are not
deduplicated.
"""
