"""Operators that prepare text, page and vector tables as training data.

Each module holds one operator with a general interface of DataFrames;
``queries`` applies them to the landed tables ``documents``, ``pages``,
``embeddings`` and ``labels``. Intermediate tables go to the shared folder that
the session names (see ``curata.session``), so that a lost executor costs only
its own tasks.
"""
