"""Business reports. Each report takes a ``SalesModel`` and returns a DataFrame.

Revenue is net sales in USD, and returned lines count as positive unless a report says otherwise.
Unpartitioned windows are used only where the row count is bounded by the calendar or a short list.
"""
