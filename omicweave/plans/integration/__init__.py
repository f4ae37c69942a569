"""Join experimental results to the graphs, and link the two graphs to each other."""
