"""The query plans of the product, DataFrame in and DataFrame out.

``audience``  dispatch plans against the lead pool
``uploads``   upload batches, their routing and the CSV staging table
``messages``  health and history of the message log
``records``   reports over the ingested keyed tables
"""
