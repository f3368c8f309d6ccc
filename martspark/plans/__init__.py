"""The sales model as DataFrame plans, from bronze to the marts. Nothing here writes a table."""
