"""DataFrame -> DataFrame operators. Each is a lazy Spark plan unless its docstring says otherwise."""
