from daybook.cli import main

main(packages=["llm"], about="Preparing text corpora for training language models.")
