"""Ready-made analyses and jobs with the service's usual settings.

Each takes a session and a folder of raw tables and returns a DataFrame. Those that write do so into a
fresh scratch folder; call the job in ``reelrank.plans`` to choose the place. Beside each module, a
``*_sql`` module states the exact results in DuckDB SQL, which the tests compare them with.
"""
