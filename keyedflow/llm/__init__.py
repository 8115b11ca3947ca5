"""Preparation of text for training language models, as Spark jobs.

``packing``, ``personal_data``, ``html_text``, ``decontamination``, ``substrings``,
``shingle_join``, ``url_filter``, ``host_quality``, ``line_dedup`` and ``language``
hold one operator each, and ``jobs`` applies them to the tables of a data folder.
"""
