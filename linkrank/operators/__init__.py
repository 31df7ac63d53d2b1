"""DataFrame operators: loading, ranking, graph profiles, crawl cleaning."""
