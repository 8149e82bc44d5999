from holdings_spark.cli import main
from holdings_spark.llm import queries

if __name__ == "__main__":
    main([queries])
