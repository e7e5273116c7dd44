from ratebook.llm.cli import main

main()
