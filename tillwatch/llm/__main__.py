from tillwatch.llm.cli import main

main()
