"""DataFrame -> DataFrame transformations of the stock service's data.

``ingest``      keep / drop / quarantine rules of the topic records
``reports``     the ranking reports
``activity``    trading and lookup activity per stock, day and side
``requests``    request routing, events, receipts, lookup answers
``joins``       as-of lookups as bucketed equi-joins
``prices``      price history and its statistics and time series
``correlation`` blocked all-pairs return correlations
``clusters``    k-means grouping of stocks
``direction``   next-day direction model
``portfolio``   minimum-variance weights
``advice``      back-tests of investment advice
``cleaning``    trades made fit for analysis
``forecast``    daily traded quantity forecast
``anomalies``   robust per-trade anomaly scores
``quality``     data-quality checks
``approx``      approximate and sampled statistics
``topics``      replay, backlog, lateness and quarantine trends of topics
"""
