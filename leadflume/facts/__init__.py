"""The fact table: spend, traffic, leads, opportunities, tours, wins and revenue in long format.

Each source is first converted to events (`layout.EVENT_COLUMNS`). Shared transforms then allocate the events to
products, add calendar columns and unpivot them, so that every measure uses the same calendar and schema.
"""
