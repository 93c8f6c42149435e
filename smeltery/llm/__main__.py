from smeltery.llm.cli import main

main()
